from creatorlake.cli import main

main()
