-- The series catalog as a dimension.
SELECT variable, provider, series_id FROM series_catalog
