-- Accounts blacklisted under the blacklist family.
SELECT DISTINCT account_id FROM blacklist WHERE upper(application_family) = 'MAHJONG'
