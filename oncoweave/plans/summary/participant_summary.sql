-- uses: summary_editions
SELECT * EXCLUDE (edition) FROM summary_editions WHERE edition = 'new'
