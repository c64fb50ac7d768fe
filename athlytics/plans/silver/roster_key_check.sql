SELECT athlete_id, count(*) AS entries, count(DISTINCT file_id) AS files,
    count(DISTINCT struct_pack(name, country)) AS variants
FROM roster_entries
GROUP BY athlete_id
HAVING count(*) > 1 OR athlete_id IS NULL
