-- uses: owner_versions
SELECT * FROM owner_versions
