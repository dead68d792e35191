SELECT DISTINCT epsg, given_x, given_y FROM {{points_in_shapes}} WHERE couche = 'SAGE'
