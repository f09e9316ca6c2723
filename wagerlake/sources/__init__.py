"""Data I/O: table schemas, exports, the bet feed and stored tables."""
