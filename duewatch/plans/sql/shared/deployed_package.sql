FROM model_packages WHERE artifact_version = '1.0.0'
