-- Situs city of each assessment from the first three ASCII letters of its community code.
WITH m(code, city) AS (
  VALUES ('RUV', 'Ruvena'), ('GOL', 'Golthi'), ('SAB', 'Sabrook'), ('EKK', 'Ekkadar'),
         ('VOL', 'Vollin'), ('THI', 'Thirsa'), ('PEM', 'Pemorro'), ('JIB', 'Jibalo'),
         ('CRE', 'Crefal'), ('HAR', 'Harost'), ('ZEL', 'Zelmi'), ('ULR', 'Ulrydon')
),
a AS (
  SELECT
    CASE WHEN trim("Asmt", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' '||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))
              IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL
         ELSE trim("Asmt", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' '||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) END AS "Asmt",
    upper(regexp_replace(coalesce("Community", ''), '[^A-Za-z]', '', 'g')) AS letters
  FROM asmt_master
)
SELECT a."Asmt", m.city AS situs_city
FROM a LEFT JOIN m ON length(a.letters) >= 3 AND m.code = substr(a.letters, 1, 3)
