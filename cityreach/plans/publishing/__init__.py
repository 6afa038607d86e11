"""Jobs that publish the files a dashboard loads."""
