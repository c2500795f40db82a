-- uses: recordings
SELECT * FROM recordings
