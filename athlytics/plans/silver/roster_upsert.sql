WITH latest AS (
    SELECT * FROM roster_entries
    WHERE athlete_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY uploaded_at DESC, file_id DESC, position DESC) = 1
)
SELECT athlete_id,
    CASE WHEN file_id IS NULL THEN kept.name ELSE latest.name END AS name,
    CASE WHEN file_id IS NULL THEN kept.country ELSE latest.country END AS country,
    file_id,
    CASE WHEN kept.athlete_id IS NULL THEN 'inserted'
         WHEN file_id IS NULL THEN 'unchanged'
         WHEN kept.name IS DISTINCT FROM latest.name OR kept.country IS DISTINCT FROM latest.country THEN 'updated'
         ELSE 'unchanged' END AS outcome
FROM one_entry_per_athlete AS kept FULL JOIN latest USING (athlete_id)
