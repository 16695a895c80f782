from earlytally.cli import main

main()
