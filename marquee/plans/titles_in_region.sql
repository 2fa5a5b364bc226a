-- Distinct localised titles listed for region 'UA'.
SELECT DISTINCT title FROM title_akas WHERE region = 'UA'
