SELECT * FROM ($_reportable_facts)
