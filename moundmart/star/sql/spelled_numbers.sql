-- Every speed or runner text that spells a decimal number, with that number.
SELECT spelling, trim(spelling)::DOUBLE AS number
FROM (SELECT speed AS spelling FROM pitches UNION SELECT runner FROM situations)
WHERE regexp_full_match(spelling, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
