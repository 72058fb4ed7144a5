FROM {{faults_by_source}} WHERE rule = 'ranges'
