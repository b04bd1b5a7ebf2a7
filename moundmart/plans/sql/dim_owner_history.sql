-- uses: owner_versions
SELECT *, 'NO' AS is_missing FROM owner_versions
