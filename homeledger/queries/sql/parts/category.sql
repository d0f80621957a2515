CASE WHEN contains(start_url, 'villas-for-sale') THEN 'sale'
     WHEN contains(start_url, 'villas-for-rent') THEN 'rent'
     WHEN contains(start_url, 'land') THEN 'land' END
