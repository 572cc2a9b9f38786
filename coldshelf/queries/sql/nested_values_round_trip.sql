SELECT log_id, logged_at, message, len(log_tags)::int AS tag_count,
       CASE WHEN len(log_tags) = 0 THEN ''
            ELSE array_to_string(list_transform(log_tags, lambda tag: coalesce(tag, '<null>')), '|') END AS tags_text,
       detail IS NOT NULL AS has_detail, detail.code AS code, detail.elapsed AS elapsed, detail.retry_at AS retry_at,
       hex(frame) AS frame_hex
FROM log_records
WHERE logged_at IS NOT NULL
