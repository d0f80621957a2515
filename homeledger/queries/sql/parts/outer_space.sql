'^{{space}}+|{{space}}+$'
