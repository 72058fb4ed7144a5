FROM {{faults_by_source}} WHERE rule = 'cancellation_code'
