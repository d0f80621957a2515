[\s\x0B\x1C-\x1F\x{85}\p{Z}]
