SELECT * FROM refresh_flatfile
