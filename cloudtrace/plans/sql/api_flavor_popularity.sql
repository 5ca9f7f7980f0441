-- Servers per named flavor over the stored listings, each server once, with shares.
WITH firsts AS (
  SELECT id, flavor.vcpus AS v, flavor.ram AS r, flavor.disk AS d FROM api_servers
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY listing, listed_at, flavor.vcpus NULLS FIRST, flavor.ram NULLS FIRST, flavor.disk NULLS FIRST) = 1),
named AS (SELECT f.name AS FLAVOR FROM firsts JOIN (VALUES ('m1.tiny', 1, 512, 1), ('m1.small', 1, 2048, 20), ('m1.medium', 2, 4096, 40),
        ('storage.medium', 1, 4096, 2048), ('m1.large', 4, 8192, 80), ('m1.xlarge', 8, 16384, 160),
        ('m1.xxlarge', 8, 32768, 160), ('m1.xxxlarge', 16, 32768, 160)) AS f(name, v, m, d) ON firsts.v = f.v AND firsts.r = f.m AND firsts.d = f.d),
counts AS (SELECT FLAVOR, count(*) AS COUNT FROM named GROUP BY FLAVOR)
SELECT FLAVOR, COUNT, CAST(round_even(CAST(COUNT AS DECIMAL(38, 10)) * 100 / sum(COUNT) OVER (), 2) AS DOUBLE) AS PERCENT
FROM counts ORDER BY COUNT DESC, FLAVOR
