-- One sample record per delivered row.
SELECT "sample" AS sample_id, subject AS subject_id, sample_type, time_from_treatment_start FROM cell_count
