-- Distinct projects of the wide sheet.
SELECT DISTINCT project AS project_id FROM cell_count
