-- Distinct subject records over all seven subject columns.
SELECT DISTINCT subject AS subject_id, project AS project_id, condition, age, sex, treatment, response
FROM cell_count
