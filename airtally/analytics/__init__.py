"""Reports built from the playlist log, the viewer count history and the landed poll responses."""
