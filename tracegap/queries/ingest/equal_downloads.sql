-- The columns of content_fingerprint but the fingerprint, found by comparing whole contents.
SELECT download_id,
    coalesce(len(lap_list), 0) AS lap_rows, coalesce(len(sample_list), 0) AS sample_rows,
    min(download_id) OVER (
        PARTITION BY season, round_number, coalesce(session_name, 'Q'), lap_list, sample_list
    ) AS first_equal_download_id
FROM downloads
NATURAL LEFT JOIN (
    SELECT download_id, list_sort(list(struct_update(feed_laps, download_id := 0))) AS lap_list
    FROM feed_laps GROUP BY download_id
)
NATURAL LEFT JOIN (
    SELECT download_id,
        list_sort(list(struct_update(feed_samples, download_id := 0))) AS sample_list
    FROM feed_samples GROUP BY download_id
)
