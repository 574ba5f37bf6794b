-- Facts that every report accepts.
SELECT * FROM ($_named_facts) WHERE NOT contains(mfr_name, '../')
