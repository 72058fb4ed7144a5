FROM {{faults_by_source}} WHERE rule = 'not_null'
