"""Models trained on the playlist log and the viewer history."""
