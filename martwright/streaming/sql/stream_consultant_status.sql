-- uses: consultant_status
SELECT * FROM consultant_status
