SELECT DISTINCT LANGUAGE AS value FROM demographics WHERE LANGUAGE IS NOT NULL
