PIVOT (
    SELECT station_code, series, unit, longitude_wgs84 AS longitude, latitude_wgs84 AS latitude,
           'y' || year AS heading, result
    FROM {{bio_status_series}} LEFT JOIN monitoring_sites ON code = station_code
    WHERE series IN ('Classe - Qualité biologique Globale', 'Classe - Diatomées benthiques',
                     'Classe - Macroinvertébrés aquatiques', 'Classe - Macrophytes', 'Classe - Poissons')
)
ON heading IN ('y2007', 'y2008', 'y2009', 'y2010', 'y2011', 'y2012', 'y2013',
               'y2014', 'y2015', 'y2016', 'y2017', 'y2018', 'y2019', 'y2020')
USING max(result)
