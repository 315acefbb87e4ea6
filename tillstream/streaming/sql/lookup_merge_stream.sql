-- However the corrections are cut into deliveries, they give the table that one merge gives.
SELECT * FROM lookup_merge
