SELECT file_id, uploaded_at, body FROM roster_files WHERE NOT (json_valid(body) AND regexp_matches(body, '^\s*[\[{]'))
