FROM {{faults_by_source}} WHERE rule = 'status_nulls'
