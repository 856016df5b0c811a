SELECT * FROM ${catalog_build}
