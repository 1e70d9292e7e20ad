-- The split of each modelling season.
SELECT season::INTEGER AS season,
    CASE WHEN season <= 2021 THEN 'train' WHEN season = 2022 THEN 'validation' ELSE 'test' END
        AS split
FROM range(2015, 2025) seasons(season)
