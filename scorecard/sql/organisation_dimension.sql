-- needs: build_organisation
SELECT DISTINCT last_update, region_cd, region_nm, area_cd, area_nm, sub_area_cd, sub_area_nm, network_cd, network_nm
FROM build_organisation
