SELECT * FROM transform_job
