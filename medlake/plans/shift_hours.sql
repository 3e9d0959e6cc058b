-- Shift length in hours across midnight.
SELECT oricenasicod, cenasicod, perasisdocidennum, properfec, properturhorini, properturhorfin,
       ((((hour(properturhorfin) * 3600 + minute(properturhorfin) * 60 + second(properturhorfin))
        - (hour(properturhorini) * 3600 + minute(properturhorini) * 60 + second(properturhorini)))
        % 86400 + 86400) % 86400) / 3600.0 AS hras_prog
FROM shifts
