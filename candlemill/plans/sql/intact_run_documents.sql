-- Every run with those of its documents that are well-formed.
SELECT ticker, run_id,
       CASE WHEN json_valid(stages_json) THEN stages_json END AS stages,
       CASE WHEN json_valid(results_json) THEN results_json END AS result
FROM run_documents
