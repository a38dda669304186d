SELECT *
FROM (SELECT ts, zone, price FROM current_prices)
PIVOT (max(price) FOR zone IN (
    'AT' AS "at", 'BE' AS be, 'DE_LU' AS de_lu, 'DK_1' AS dk_1, 'DK_2' AS dk_2, 'EE' AS ee,
    'FI' AS fi, 'FR' AS fr, 'LT' AS lt, 'LV' AS lv, 'NL' AS nl, 'NO_1' AS no_1, 'NO_2' AS no_2,
    'NO_2_NSL' AS no_2_nsl, 'NO_3' AS no_3, 'NO_4' AS no_4, 'NO_5' AS no_5, 'PL' AS pl,
    'SE_1' AS se_1, 'SE_2' AS se_2, 'SE_3' AS se_3, 'SE_4' AS se_4
))
WHERE coalesce("at", be, de_lu, dk_1, dk_2, ee, fi, fr, lt, lv, nl, no_1, no_2, no_2_nsl, no_3,
               no_4, no_5, pl, se_1, se_2, se_3, se_4) IS NOT NULL
