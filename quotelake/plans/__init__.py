"""Jobs: load Silver, build Gold and marts, land responses, and run the stages in order."""
