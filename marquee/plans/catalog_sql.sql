-- The SQL question answered over the registered catalogue: localised titles for region UA.
SELECT DISTINCT title FROM title_akas WHERE region = 'UA'
