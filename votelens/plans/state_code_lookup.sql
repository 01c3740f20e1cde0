-- Distinct state and state code pairs.
SELECT DISTINCT state, state_code FROM state_codes
