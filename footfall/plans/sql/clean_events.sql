{cleaned of raw_stage}
