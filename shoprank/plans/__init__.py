"""End-to-end jobs.  Each public function takes a session and the folder of raw
tables (one `<table>.parquet` per input) and returns the job's result."""
