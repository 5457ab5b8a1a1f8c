-- uses: current_marker_results
SELECT * EXCLUDE (raw_status) FROM current_marker_results
