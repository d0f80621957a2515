'^{{space}}*([+-]?[0-9]+){{space}}*$'
