SELECT DISTINCT * FROM silver_updates NATURAL JOIN newest_announcements
