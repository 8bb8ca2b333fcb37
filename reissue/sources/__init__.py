"""Report data sources: the video service, the data lake, the drop folder, and their snapshots."""
