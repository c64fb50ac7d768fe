SELECT count(*) AS ingested, count(*) FILTER (is_missing) AS missing,
    count(*) FILTER (is_missing OR is_over_limit) AS quarantined
FROM parsed_bronze
