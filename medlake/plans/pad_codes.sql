-- Licence numbers trimmed and left-padded with zeros to six characters, never cut.
SELECT tipdocidenpercod, perasisdocidennum,
       CASE WHEN length(trim(perasisprocolcod, ' ')) < 6 THEN lpad(trim(perasisprocolcod, ' '), 6, '0')
            ELSE trim(perasisprocolcod, ' ') END AS perasisprocolcod
FROM staff
