"""Synthetic landing files for one daily run, small enough to calculate commission by hand."""

FIRST_DAY_FILES = {
    "deals.csv": (
        "source,deal,comments\n"
        "blog,per click,total commision= raw_earnings + clicks*2\n"
        "forum,odd,half of it\n"
        "Default,flat fee,total commision= raw_earnings + 5\n"
    ),
    "central_mapping.csv": "variant,standard,country\nAcme UK,ACME,GB\nacme,ACME,GB\n",
    "voluum_mapper.csv": "brand,source\nblog brand,blog\n",
    "voluum/2024-05-01.csv": "h\n2024/05/01 00:00:7,blog brand,10\n2024-05-02,blog brand,3\n",
    "routy/2024-05-01.csv": (
        "h\n,blog,Acme UK,GB,NULL,40,2,1\n,blog,acme,GB,NULL,20,1,0\n,forum,Zed,,,7,1,0\n"
    ),
    "manual/2024-05-02.csv": "h\n2024-05-02,blog,Zed,30,1,1\n2024-05-02,blog,Zed,n/a,1,1\n",
    "scrapers/2024-05-01.csv": "h\n,blog,acme,GB,100,10\n",
    "scrapers/2024-05-03.csv": "h\n,blog,acme,GB,151,20\n",
}
