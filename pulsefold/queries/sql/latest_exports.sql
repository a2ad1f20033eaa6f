SELECT subject_id, path, make_timestamp(epoch_us(modified_at)) AS modified_at,
       count(*) OVER (PARTITION BY subject_id) AS candidates
FROM export_archives
WHERE string_split(path, '/')[-1] LIKE 'export%.zip'
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY modified_at DESC, path DESC) = 1
