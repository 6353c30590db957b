-- needs: build_organisation
SELECT DISTINCT * FROM build_organisation
