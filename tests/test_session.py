from legwork.session import derive_session


def test_derive_session_handles_parent_with_application_level_config(spark, tmp_path):
    parent_session = spark.newSession()
    # Mimic how SparkSession.builder applies config to an already running session.
    parent_session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path)
    )
    parent_session.conf.set("legwork.example", "kept")
    derived_session = derive_session(
        parent_session, {"spark.sql.shuffle.partitions": 3}
    )
    assert derived_session.conf.get("legwork.example") == "kept"
    assert derived_session.conf.get("spark.sql.shuffle.partitions") == "3"
