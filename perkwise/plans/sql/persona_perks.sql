-- Each active user's persona and perk.
WITH thresholds AS ($persona_thresholds)
SELECT * FROM ($persona_rules)
