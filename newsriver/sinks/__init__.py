"""Writers with the commit rules the jobs rely on."""
