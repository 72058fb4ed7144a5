FROM {{faults_by_source}} WHERE rule IN ('airline_format', 'airport_format')
