-- uses: session_count
SELECT * FROM session_count WHERE session_count > 1
