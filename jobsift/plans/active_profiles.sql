-- Candidates whose extraction flag is on.
SELECT candidate_id, name FROM profiles WHERE run_extract_jobs
