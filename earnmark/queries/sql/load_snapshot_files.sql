WITH snapshots AS (
    SELECT 'central_mapping' AS dataset, variants AS field_1, std_operator AS field_2,
        country AS field_3, file_id
    FROM central_mapping_after_load
    UNION ALL
    SELECT 'deals', marketing_source, deal, comments, file_id FROM deals_after_load
    UNION ALL
    SELECT 'voluum_mapper', voluum_brand, marketing_source, NULL, file_id
    FROM voluum_mapper_after_load
)
SELECT * EXCLUDE (file_id), file_id IN (SELECT file_id FROM picked_files) AS is_new FROM snapshots
