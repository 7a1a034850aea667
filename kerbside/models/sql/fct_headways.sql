-- uses: session_headways
SELECT * EXCLUDE (session_no, bus_index) FROM session_headways
