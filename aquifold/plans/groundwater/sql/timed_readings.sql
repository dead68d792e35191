SELECT *, epoch_ms(timestamp_mesure) AS measured_at, niveau_nappe_eau AS level, profondeur_nappe AS depth
FROM level_readings
