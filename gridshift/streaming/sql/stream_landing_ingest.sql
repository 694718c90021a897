SELECT *
FROM $landing_load
